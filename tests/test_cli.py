import pytest

from segmentry import cli
from segmentry.reporting import log


@pytest.fixture(autouse=True)
def restore_log_level():
    level = log.level
    yield
    log.setLevel(level)


def test_help_lists_batch_and_streaming_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        job in help_text
        for job in ("merge_monthly_files", "rfm_tier_report", "count_arriving_tiers")
    )
