"""Declared-schema readers for the tables and text feeds, the versioned
snapshot store the loads write to, and JDBC reading and appending."""
