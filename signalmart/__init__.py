"""signalmart: daily equity-signal analytics on Spark.

The library loads and checks daily price bars, precomputed factor scores,
upstream labels, issuer data and per-broker flows; builds rolling features per
ticker; ranks tickers against each other each day into a labelled composite
score; measures how each label performed over the following 20 sessions; and
turns that measured edge into capped fractional-Kelly risk weights served as
watchlists, screens and metric queries.

Every operator is a function from DataFrames to a DataFrame. Python only
declares the plan; Spark plans and runs it. The weights are risk sizing for
decision support, not investment advice.
"""

__version__ = "0.1.0"
