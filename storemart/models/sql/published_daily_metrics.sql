SELECT * FROM {{metrics_daily}}
