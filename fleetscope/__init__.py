"""PySpark operations analytics for a fleet of cluster deployments.

A *model* is one deployment. Its *apps* have numbered *units* (``app/N``) that run on *machines*.
It is installed from a catalog *recipe* with optional *add-ons*, and its intended topology is a
*bundle* that *overlays* add to or remove from.
"""

__version__ = "0.1.0"
