"""arpledger: ARP / IPv6 Neighbor Discovery address tracking on Apache Spark.

The library turns captured Ethernet frames into a history of which hardware
(MAC) address held each IP address on each interface, raises alerts when a
binding appears or changes, enriches MACs with IEEE vendor names and
addresses with host names, and answers current and historical lookups.

Every job is a plain function over DataFrames; the ``plans`` package holds
end-to-end jobs that read the landed tables from a folder, and the
``streaming`` package holds the Structured Streaming versions of the watch.
"""

__version__ = "0.1.0"
