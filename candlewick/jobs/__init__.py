"""Named jobs: ``job(spark, data_dir)`` loads the tables it needs from ``data_dir`` and returns a DataFrame.

Each job applies the operators with the default parameters in ``candlewick.jobs.defaults``; jobs that
write tables write them to a fresh folder inside the session's shared checkpoint folder.
"""
