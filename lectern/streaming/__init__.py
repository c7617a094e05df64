"""Structured Streaming jobs over the endpoint event log.

The raw log is read as a file stream and de-duplicated once into a request
table (each batch adds only the requests that the table lacks, in whatever
order the files arrive). Everything downstream reads that table as a
stream: windowed and daily counts are kept as streaming aggregations, and
endpoint answers are computed per micro-batch. Downstream results go to
change logs that are read by one folder per micro-batch, so a restart that replays a
batch neither loses nor repeats rows.
"""
