"""Exact searches over directed graphs stored as DataFrames.

Paths never leave a weakly connected component (``island``), so the graph is first partitioned by component and
each search is shuffled to the edges it can use. Components within a size limit are searched locally in tasks,
one batch of origins per task. Larger ones are searched by iteratively joining the frontier to the edges until
convergence. Both strategies give the same results.
"""
