"""Models trained on curated data. They identify faulty sensors and never modify observations."""
