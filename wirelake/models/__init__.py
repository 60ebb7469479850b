"""Models trained on the stories: categories, topics, source segments and volume."""
