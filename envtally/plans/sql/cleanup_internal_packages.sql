SELECT * FROM env_packages WHERE {{is_third_party}}
