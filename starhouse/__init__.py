"""starhouse: a Spark-native dimensional warehouse for a video-rental chain.

Raw (bronze) extracts of the operational database are cleaned into one typed row
per key (silver), tracked as Type 2 history, and modelled into a star schema
(gold): dimensions, a weighted bridge, rate periods and two transaction facts,
followed by a declarative data-quality suite.  Every transform is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
sees through all of it.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
