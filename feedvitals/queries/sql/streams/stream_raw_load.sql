FROM (${load_raw_files})
