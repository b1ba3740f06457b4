"""Entry points that read inputs, combine operators and publish reports to an output folder."""
