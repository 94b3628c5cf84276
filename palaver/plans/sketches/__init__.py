"""Jobs that use sketches to estimate distinct counts, quantiles and frequent words."""
