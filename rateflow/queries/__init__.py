"""Predefined jobs and reports that run on a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The input is never
modified: jobs write only to scratch storage, and their results stay readable until the application exits.
Queries expressible in SQL have a reference implementation in ``sql/<name>.sql``, and tests check that both match.
"""
