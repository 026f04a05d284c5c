"""Streaming jobs that update tables from incoming files or changes reported by the service.

Each job takes ``(spark, data_dir)``, processes all new input since its last run with the same
``output_dir``, and returns its table. Old versions can arrive weeks late, so no job uses a
watermark: results are independent of arrival order, batch boundaries and restarts.
"""
