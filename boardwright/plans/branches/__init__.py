"""Jobs that report on repository branches: previews, activity and relationships."""
