"""Writers for reports, export files and incrementally updated tables."""
