"""Named queries and jobs.

Every query here takes ``(spark, data_dir)``, reads the tables it needs from
that folder and returns a DataFrame without collecting it.  Jobs that write
tables take an output location as well.
"""
