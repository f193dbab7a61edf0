"""Jobs and reports over the feeds. Functions named after a report take a
Spark session and the folder holding the feed tables and return a DataFrame."""
