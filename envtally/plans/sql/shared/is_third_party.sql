NOT starts_with(package_name, '_') AND package_name NOT IN (FROM stdlib_modules)
