"""Writers: event lake and archive files, message topics, and the SQL warehouse."""
