"""End-to-end jobs.  Each public ``*_job`` function takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet snapshot per table: the source copies
(``<table>_src``), the warehouse copies (``<table>_tgt``), the landing-area
listing (``landed_file``) and records (``change_record``), bulk-load extracts
(``load_record``), the source dictionary (``dict_columns``, ``dict_indexes``,
``dict_index_columns``) and the warehouse catalog (``table_inventory``).
"""
