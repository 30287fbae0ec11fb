"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads its tables from ``data_dir``
(``<data_dir>/<table>.parquet``) and returns a DataFrame.  Jobs that write
(side tables, marks tables, stream sinks) write under the session's shared
checkpoint folder and return what they wrote, read back.  Modules:

* ``readings``  -- dedup rules, marks and emit order over ``sensor_readings``.
* ``rounds``    -- one trigger's work against a stored marks table, and a
  resumable batch-by-batch replay.
* ``messages``  -- decode, validate, encode and deduplicate the message log.
* ``streams``   -- the stream forms, replaying stored tables as streams.
* ``reports``   -- counts and checks that explain what the rules keep.
* ``synthetic`` -- disordered feeds and sample readings.
"""
