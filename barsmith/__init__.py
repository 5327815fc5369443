"""barsmith: Spark jobs for daily market bars.

Quote responses and per-ticker CSV files become a clean open/high/low/close/volume
panel; window functions add returns, volatility, moving averages, RSI, volume
features and a forward-return label; a chronological split feeds an ensemble of
gradient-boosted regressors trained and applied with Spark ML.

Every operator is a function from DataFrame to DataFrame (compose them with
``df.transform``) or a job that reads and writes tables through Spark.
"""

__version__ = "0.1.0"
