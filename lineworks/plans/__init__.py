"""Reports, checks and forecasts over the prepared line tables.

Inputs are ``batch_facts`` (one row per current batch), the ``stops`` table,
the prepared batches and the product and cause sheets; each function returns a
lazy DataFrame.
"""
