"""Output sinks: text reports, quarantine directories and tables persisted between runs."""
