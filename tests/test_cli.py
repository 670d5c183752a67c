import os
import subprocess
import sys


def _run(args, cwd):
    return subprocess.run([sys.executable, "-m", "cardsift", *args], cwd=cwd,
                          capture_output=True, text=True, timeout=600)


def test_train_then_screen_batch_with_the_saved_model(spark, data_root, scratch_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tables = f"{data_root}/sf0.001"
    trained = _run(["train", "--labeled", f"{tables}/labeled_transactions.parquet",
                    "--model-out", f"{scratch_dir}/model"], repo)
    assert trained.returncode == 0, trained.stderr[-2000:]
    screened = _run(["screen-batch", "--messages", f"{tables}/messages.parquet",
                     "--out", f"{scratch_dir}/out", "--intake", f"{scratch_dir}/intake",
                     "--model", f"{scratch_dir}/model"], repo)
    assert screened.returncode == 0, screened.stderr[-2000:]
    out = spark.read.parquet(f"{scratch_dir}/out")
    landed = spark.read.parquet(f"{scratch_dir}/intake")
    assert out.count() == landed.where("outcome = 'accepted'").count() > 0
    assert out.where("route IS NULL").count() == 0
