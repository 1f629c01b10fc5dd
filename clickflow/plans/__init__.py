"""Jobs over stored tables: functions of (spark, base_dir) returning DataFrames."""
