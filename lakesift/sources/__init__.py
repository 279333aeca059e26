"""Readers and writers: landing folders, zone tables, delimited/XML/config files and JDBC."""
