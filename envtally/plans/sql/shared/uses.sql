SELECT s.*, package_name FROM {{sessions}} s JOIN env_packages USING (event_hash)
