"""DataFrame operators: extraction, roll-ups, alerts, themes and data checks."""
