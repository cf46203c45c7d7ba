"""The dimensional model: staging, dimensions, fact, marts, questions and checks."""
