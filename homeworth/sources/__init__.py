"""Table and CSV readers, and output storage that lets interrupted jobs resume."""
