SELECT event_hash, package_name FROM env_packages WHERE {{is_third_party}}
