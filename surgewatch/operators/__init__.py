"""DataFrame-in, DataFrame-out operators; each composes with ``DataFrame.transform``."""
