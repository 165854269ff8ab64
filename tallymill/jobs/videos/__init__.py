"""Video listing jobs: category, video and uploader rankings, and a rating model."""
