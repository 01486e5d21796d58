"""Jobs: the study, one function per result set, stored runs, streams and the incremental merge."""
