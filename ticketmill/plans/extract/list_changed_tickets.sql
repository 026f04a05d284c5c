{{paged_key_scan}}
