"""Runnable jobs, each a function ``(spark, data_dir) -> DataFrame``.

``cdc`` change-log jobs, ``logs`` replays, ``metrics`` metric and flight jobs,
``store`` store/loader/typed-table jobs, ``jobs`` streaming jobs and restart
drills; ``*_sql`` modules hold reference SQL used by the tests.
"""
