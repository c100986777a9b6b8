SELECT file_path AS source_path FROM (${landing_file_inventory}) WHERE status = 'read'
