"""Build reviewable batch plans for jobs and render them as scripts."""
