"""Reports on championships, careers and lap timing.

Window functions run on deduplicated rows, partitioned by session, by series and season, or by series
and driver. These partitions stay small as more series are added to the lake. Groups keyed by team,
venue or shared driver id keep growing, so those keys are only used in aggregations.
"""
