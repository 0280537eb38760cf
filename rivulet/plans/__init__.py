"""Jobs composed from the operators, one function per job, reading their tables from a folder."""
