"""Sources: declared-schema table reads, flat files and export documents."""
