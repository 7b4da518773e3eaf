"""Rule-based fraud scoring, behavioural patterns and audit samples."""
