"""DataFrame-to-DataFrame analyses over the star schema. None triggers an action."""
