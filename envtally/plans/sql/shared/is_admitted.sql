package_name IN {{load_allowlist}} OR NOT EXISTS {{load_allowlist}}
