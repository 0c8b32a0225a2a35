"""Threadmill is a Spark pipeline that cleans and scores user comments from a database and loads them into a lake."""

__version__ = "0.1.0"
