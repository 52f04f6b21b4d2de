"""leaklens: leak-test quality analytics on Apache Spark.

End-of-line air-leak tests give every gearbox a pressure reading on four
channels, a line verdict and sometimes a trusted audit verdict.  This package
turns uploaded workbooks and exported records into a typed test table and
answers the quality questions a line engineer asks of it -- yield per channel,
sheet and shift, agreement with the audit test, failure notes, drift,
anomalies, recommended pressure bands and pass/fail models -- as Spark
DataFrame, MLlib and Structured Streaming jobs.

Layout:

* ``functions``  -- column expressions (text cleaning, statistics helpers);
* ``sources``    -- table readers and writers (Parquet, workbooks, JSON exports);
* ``operators``  -- ``DataFrame -> DataFrame`` analytics;
* ``plans``      -- ready-made jobs that read a data folder and run an operator;
* ``streaming``  -- the live scoring stream and its bounded prediction log.
"""

CHANNELS = (1, 2, 3, 4)

__all__ = ["CHANNELS"]
