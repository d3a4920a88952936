"""DataFrame-to-DataFrame operators of the warehouse.

Operators take and return DataFrames and do no I/O, so batch jobs and the
streaming jobs' micro-batches share them.
"""
