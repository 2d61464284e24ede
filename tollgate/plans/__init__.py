"""Jobs: compositions of sources, operators and sinks, runnable on a data folder."""
