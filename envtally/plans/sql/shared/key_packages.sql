'brisk_regrid', 'quenbench', 'quencore', 'tolvar'
