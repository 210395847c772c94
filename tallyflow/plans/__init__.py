"""Named jobs: each takes a session and the folder holding the input tables.

Input tables are read as ``<folder>/<table>.parquet``. Jobs that store tables
write them under a fresh folder of the session's shared root (see
:mod:`tallyflow.session`).
"""
