{{table_upsert}}
