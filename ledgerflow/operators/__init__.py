"""DataFrame-to-DataFrame operators; no actions, no I/O."""
