"""Jobs that bind the operators to the tables stored under one folder.

Every public function here takes ``(spark, folder)`` and returns a DataFrame;
``folder`` holds one Parquet table per input (see ``sources.tables``).
"""
