"""The parcel preset and every report and job built on it.

Each public query function takes ``(spark, tables_dir)``: the folder that
holds the raw tables ``parcel_readings``, ``parcel_metadata``,
``parcel_updates`` and ``quality_thresholds``.
"""
