"""Jobs: functions of (spark, tables_dir) that read the input tables from a
folder and return the result DataFrame of one report or step."""
