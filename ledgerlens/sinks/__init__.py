"""Writers and text layouts for finished reports."""
