"""Example topic-to-topic SQL job: two table definitions, an INSERT statement and its UDF."""
