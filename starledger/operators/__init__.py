"""DataFrame-to-DataFrame building blocks: cleaning, the star model,
aggregates, rankings, windows over time, budget spreading and quality checks."""
