"""Jobs over a folder of stored tables.

Each public function takes ``(spark, base)`` where ``base`` is a folder holding
one Parquet dataset per table (``{base}/{table}.parquet``), reads the tables it
needs with their declared schemas, composes operators and returns the result.
Functions named ``*_outputs`` return every output of a job as a dict so that
``souk.plans.io.write_outputs`` can store them.
"""
