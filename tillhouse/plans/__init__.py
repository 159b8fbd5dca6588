"""The batch jobs that build and maintain silver, gold and the star schema."""
