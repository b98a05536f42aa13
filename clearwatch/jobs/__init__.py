"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the stored tables (``alert_records``,
``annual_rates``, ``fire_months``, ``wh_dim_time``, ``wh_dim_location``,
``wh_fact_alerts``) as ``<name>.parquet``. Jobs that write (layers,
warehouse loads, views, exports, streams) write below a fresh run folder in
the shared folder named by ``spark.checkpoint.dir`` and never modify
``data_dir``. Every job returns a DataFrame of its result.
"""
