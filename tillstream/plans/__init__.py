"""Named jobs that read a folder of tables and compose operators into one result."""
