"""Readers and writers: raw export tables, XML dump lines, JDBC and file layout."""
