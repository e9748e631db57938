"""quantlane: DataFrame operators for market series, pair trading, macro systems and advert text.

Every operator is a function from DataFrames to DataFrames, usable with ``df.transform``.
Ordered operators take explicit key columns and an order column; nothing is aligned by
position. Learned state (bins, dictionaries, vocabularies, per-series fits) is itself a table.
"""

__version__ = "0.1.0"
