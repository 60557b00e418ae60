"""Writers: enveloped JSON, flat and partitioned tables, CSV summaries."""
