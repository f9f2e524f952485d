"""Basketball scouting on Spark.

Stored game pages, box scores and play-by-play logs go in; ordered and coded
plays with running scores and lineups, opponent box scores, team ratings,
Four Factors against the league, player efficiency tables and player-style
clusters come out.  Every operator is a plain function from DataFrames to a
DataFrame and covers every tournament, team and game in one job.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Python tasks (page parsing, lineup tracking, file writing, model passes)
# call functions of this package.  Shipping them by value with each task
# means executors need not have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
